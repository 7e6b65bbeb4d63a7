-- uses: sales
-- Each sale once for every user who may see it.
SELECT DISTINCT user_name, s.*
FROM access_grants g JOIN sales s ON role_name = 'Director'
    OR role_name = 'Operations Manager' AND coalesce(g.city, g.branch) IS NOT NULL
    AND (g.city IS NULL OR g.city = s.city) AND (g.branch IS NULL OR g.branch = s.branch)
    AND segment IN ('Sleeping', 'At Risk')
