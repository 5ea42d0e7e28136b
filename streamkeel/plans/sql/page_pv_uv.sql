SELECT item_id, count(*) AS pv, count(DISTINCT user_id) AS uv FROM user_behavior
WHERE lower(trim(behavior)) = 'pv' GROUP BY item_id
