SELECT * FROM journal_corrections
QUALIFY row_number() OVER (PARTITION BY voucher ORDER BY changed_at DESC, change_id DESC) = 1
