WITH RECURSIVE holdings AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS address
    FROM user_versions
    WHERE address != ''
),
reachable (user_id, other_id) AS (
    SELECT user_id, user_id FROM user_states
    UNION
    SELECT reachable.user_id, theirs.user_id
    FROM reachable
    JOIN holdings AS ours ON ours.user_id = other_id
    JOIN holdings AS theirs USING (address)
)
SELECT user_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
