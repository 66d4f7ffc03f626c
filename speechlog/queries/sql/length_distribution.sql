SELECT * FROM length_buckets ORDER BY length_bucket NULLS FIRST
