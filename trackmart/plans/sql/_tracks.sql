tracks AS (
    SELECT * FROM historic
    UNION ALL
    SELECT * FROM live
)
