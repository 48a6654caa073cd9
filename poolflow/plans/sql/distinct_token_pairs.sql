SELECT array_to_string(list_sort(string_split(pool_name, '/')), '/') AS pair,
       count(DISTINCT pool_address) AS pool_count
FROM swap_files JOIN pool_info USING (pool_address)
WHERE swap_date IS NOT NULL AND contains(pool_name, '/')
GROUP BY ALL
