WITH actions AS (
    SELECT sk_id_curr,
        CASE count(*) FILTER (months_balance >= -1)
            WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM (
        SELECT sk_id_curr, months_balance FROM pos_cash_balance
        UNION ALL
        SELECT sk_id_curr, months_balance FROM credit_card_balance
    )
    GROUP BY sk_id_curr
), pos AS (
    SELECT sk_id_curr, count(*) AS pos_rows,
        avg(if(isnan(COLUMNS('^(?:months|cnt|sk_dpd).*')), NULL,
            COLUMNS('^(?:months|cnt|sk_dpd).*'))) AS "pos_\0"
    FROM pos_cash_balance GROUP BY sk_id_curr
), cards AS (
    SELECT sk_id_curr, count(*) AS credit_rows,
        avg(if(isnan(COLUMNS('^(?:months|amt|cnt|sk_dpd).*')), NULL,
            COLUMNS('^(?:months|amt|cnt|sk_dpd).*'))) AS "credit_\0"
    FROM credit_card_balance GROUP BY sk_id_curr
)
SELECT sk_id_curr, merge_action, coalesce(COLUMNS('_rows'), 0),
    coalesce(COLUMNS('_(months|amt|cnt|sk)_'), 0)
FROM actions LEFT JOIN pos USING (sk_id_curr) LEFT JOIN cards USING (sk_id_curr)
