-- Each snapshot's turn in the master build and the rows it inserts.
WITH both_tables AS (
    SELECT true AS is_roll, voter_id, extract_date FROM voter
    UNION ALL
    SELECT false, voter_id, extract_date FROM voter_history
),
judged AS (
    SELECT *, 1 = rank() OVER (
        PARTITION BY is_roll, voter_id
        ORDER BY extract_date = DATE '2018-11-13' DESC, extract_date DESC
    ) AS inserted
    FROM both_tables
)
SELECT row_number() OVER (ORDER BY extract_date = DATE '2018-11-13' DESC, extract_date) AS fid,
    extract_date, strftime(extract_date, 'import_%Y%m%d.db') AS filename,
    row_number() OVER (ORDER BY extract_date = DATE '2018-11-13' DESC, extract_date DESC)::INT
        AS merge_order,
    'ok' AS merge_status, count(*) FILTER (inserted AND is_roll) AS voter_inserts,
    count(*) FILTER (inserted AND NOT is_roll) AS history_inserts
FROM judged
GROUP BY extract_date
