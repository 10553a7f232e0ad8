-- uses: calendar_days
SELECT *, (SELECT count(*) FROM journal WHERE posting_date = full_date) AS postings
FROM calendar_days
