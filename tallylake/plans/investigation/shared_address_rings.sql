WITH RECURSIVE uses AS (
    SELECT DISTINCT ip_address, account_id FROM bank_transactions WHERE account_id IS NOT NULL AND ip_address <> ''
), private_uses AS (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY ip_address) <= 10
), links AS (
    SELECT DISTINCT a.account_id, b.account_id AS other
    FROM private_uses a JOIN private_uses b ON a.ip_address = b.ip_address AND a.account_id <> b.account_id
), reach AS (
    SELECT * FROM links
    UNION SELECT reach.account_id, links.other FROM reach JOIN links ON links.account_id = reach.other
), members AS (
    SELECT account_id, min(other) AS ring_id,
           (SELECT count(*) FROM bank_transactions t WHERE t.account_id = reach.account_id AND status = 'flagged')
               AS flagged
    FROM reach
    GROUP BY account_id
)
SELECT account_id, ring_id, count(*) OVER ring AS ring_size, (sum(flagged) OVER ring)::BIGINT AS ring_flagged_count
FROM members
WINDOW ring AS (PARTITION BY ring_id)
