SELECT * FROM {{source_and_landed_counts}} WHERE source_count <> target_count
