SELECT DISTINCT * FROM journal
