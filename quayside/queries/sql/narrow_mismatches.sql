SELECT range_width, empid - (empid % range_width + range_width) % range_width AS range_start,
       sum(source_count)::BIGINT AS source_rows, sum(target_count)::BIGINT AS target_rows
FROM (SELECT *, unnest([16777216, 1048576, 65536, 4096, 256, 16])::BIGINT AS range_width
      FROM {{source_and_landed_counts}})
WHERE empid IS NOT NULL
GROUP BY ALL
HAVING bool_or(source_count <> target_count)
