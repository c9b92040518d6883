SELECT DISTINCT change_id, loan_id, changed_at AS checked_out_at,
       (
           SELECT min(changed_at) FROM loan_changes
           WHERE loan_id = checkout.loan_id AND change_type = 'update' AND status = 'Returned'
             AND changed_at BETWEEN checkout.changed_at AND checkout.changed_at + INTERVAL 720 HOUR
       ) AS returned_at
FROM loan_changes AS checkout
WHERE change_type = 'insert'
