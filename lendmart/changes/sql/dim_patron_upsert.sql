WITH feed AS (
    SELECT *, dense_rank() OVER (ORDER BY changed_at, change_id) AS turn FROM patron_changes
),
edits AS (
    SELECT patron_id, name, valid_date(membership_date) AS joined,
           min(turn) OVER (PARTITION BY patron_id) AS first_turn
    FROM feed
    WHERE change_type <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY patron_id ORDER BY turn DESC) = 1
),
closed AS (
    SELECT patron_id FROM feed GROUP BY ALL HAVING arg_max(change_type, turn) = 'delete'
)
SELECT row_number() OVER (ORDER BY patron_key NULLS LAST, first_turn) AS patron_key, patron_id,
       if(first_turn IS NULL, patron_name, name) AS patron_name,
       if(first_turn IS NULL, membership_date, joined) AS membership_date,
       patron_id IN (SELECT * FROM closed) AS is_deleted
FROM dim_patron FULL JOIN edits USING (patron_id)
