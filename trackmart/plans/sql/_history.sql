history AS (
    SELECT DISTINCT * FROM l_rows
)
