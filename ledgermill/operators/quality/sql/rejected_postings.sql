-- uses: screened_postings
SELECT * EXCLUDE (known_shares, faults, product_faults),
       array_to_string(list_transform(faults || product_faults[:1], lambda fault: fault[1]), ',')
           AS broken_rules
FROM screened_postings
WHERE len(faults) > 0 OR known_shares = 0
