SELECT u.user_id,
       CASE WHEN ok.url IS NOT NULL AND u.profile_picture <> '' THEN u.profile_picture ELSE 'default.png' END AS avatar,
       coalesce(ok.url IS NOT NULL AND u.profile_picture <> '', false) AS reachable
FROM user_docs u
LEFT JOIN (SELECT url FROM avatar_status WHERE status = 200) ok ON ok.url = u.profile_picture
