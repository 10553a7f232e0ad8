SELECT area, count(*) AS centers, count(DISTINCT cost_owner_id) AS owners,
       if(owners = 1, max(cost_owner_id), NULL) AS cost_owner
FROM cost_centers
GROUP BY area
