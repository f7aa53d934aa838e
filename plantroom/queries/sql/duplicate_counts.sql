SELECT feed, coalesce(sum(surplus_rows), 0)::BIGINT AS duplicates
FROM record_counts LEFT JOIN repeated_rows USING (feed)
GROUP BY ALL
