SELECT row_number() OVER (ORDER BY costcenter_id)::INT AS costcenter_key, * FROM cost_centers
