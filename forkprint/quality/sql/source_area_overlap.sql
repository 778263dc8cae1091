SELECT area,
       CASE WHEN recent.n IS NULL THEN 'history_only' WHEN history.n IS NULL THEN 'recent_only' ELSE 'both' END
           AS presence,
       coalesce(history.n, 0) AS n_history, coalesce(recent.n, 0) AS n_recent
FROM (SELECT area, count(*) AS n FROM balance_history GROUP BY area) history
FULL JOIN (SELECT area, count(*) AS n FROM balance_recent GROUP BY area) recent USING (area)
WHERE area IS NOT NULL
