SELECT min(seq) AS seq, * EXCLUDE (seq) FROM touches GROUP BY ALL
