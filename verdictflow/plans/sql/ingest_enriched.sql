-- uses: decoded_messages
SELECT src_partition, src_offset, msg_key, sent_suspect AS suspect, sent_complete AS lookup_complete,
       activity_id, user_id, common_name, room_number, email, ip, domain,
       city, state, latitude, longitude, message, date_text, action
FROM decoded_messages
WHERE topic = 'enriched' AND readable
