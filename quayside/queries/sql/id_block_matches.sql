SELECT empid // 1000 - (empid % 1000 < 0)::INTEGER AS id_block,
       sum(source_count)::BIGINT AS source_rows, sum(target_count)::BIGINT AS target_rows,
       bool_and(source_count = target_count) AS "matches"
FROM {{source_and_landed_counts}}
GROUP BY ALL
