-- uses: status_records
WITH starts AS (
    SELECT *, lag(account_status) OVER in_order AS previous_status
    FROM status_records
    WINDOW in_order AS (PARTITION BY account_id ORDER BY status_as_of)
    QUALIFY row_number() OVER in_order = 1 OR previous_status IS DISTINCT FROM account_status
)
SELECT account_id, account_status, status_as_of AS valid_from,
       lead(status_as_of) OVER (PARTITION BY account_id ORDER BY status_as_of) AS valid_to, previous_status
FROM starts
