SELECT object_key, min(arrived_at) AS first_arrived_at FROM object_arrivals GROUP BY ALL
