-- uses: allocate_to_products, unmapped_to_overhead
SELECT * FROM allocate_to_products UNION ALL SELECT * FROM unmapped_to_overhead
