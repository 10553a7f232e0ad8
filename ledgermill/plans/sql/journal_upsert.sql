-- uses: stream_corrections_merge
SELECT *, NULL::BIGINT AS change_id FROM journal ANTI JOIN journal_corrections USING (voucher)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, is_deleted) FROM stream_corrections_merge WHERE NOT is_deleted
