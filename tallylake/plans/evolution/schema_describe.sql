WITH nulls AS (
    SELECT 'source' AS side, * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM bank_transactions) ON COLUMNS(*)
        INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'bronze', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM txn_changes) ON COLUMNS(*)
        INTO NAME column_name VALUE nulls)
), described AS (
    SELECT side, column_name, ordinal_position::INTEGER AS place, nulls,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS sql_type
    FROM nulls JOIN information_schema.columns USING (column_name)
    WHERE table_name = if(side = 'source', 'bank_transactions', 'txn_changes')
)
SELECT column_name, s.place AS source_position, s.sql_type AS source_type, s.nulls AS source_nulls,
       b.place AS bronze_position, b.sql_type AS bronze_type, b.nulls AS bronze_nulls,
       CASE WHEN b.place IS NULL THEN 'source_only' WHEN s.place IS NULL THEN 'bronze_only'
            WHEN s.sql_type <> b.sql_type THEN 'retyped' ELSE 'same' END AS comparison
FROM (FROM described WHERE side = 'source') s FULL JOIN (FROM described WHERE side = 'bronze') b
    USING (column_name)
