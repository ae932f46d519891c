SELECT src_offset, src_partition, record_ms, msg_key, value FROM activity_messages
