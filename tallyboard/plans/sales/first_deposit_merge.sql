SELECT job_id, id AS payment_id, date_added AS first_payment, amount, 'kept' AS merge_action
FROM counting_payments
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY date_added, id) = 1
