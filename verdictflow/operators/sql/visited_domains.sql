-- Each visited domain with its traffic, its current verdict and its normal form.
-- uses: archived_visits
SELECT domain, suspect, count(*) AS activities, count(DISTINCT user_id) AS users,
       translate(rtrim(regexp_replace(domain, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '.'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normal_domain
FROM archived_visits
GROUP BY domain, suspect
