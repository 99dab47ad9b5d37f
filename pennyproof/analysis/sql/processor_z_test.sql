SELECT processor_a, processor_b, gap / nullif(sqrt(p * (1 - p) * weight), 0) AS z,
       ifnull(abs(z) > 1.96, false) AS is_significant
FROM (
    SELECT a.processor AS processor_a, b.processor AS processor_b, a.failed / a.total - b.failed / b.total AS gap,
           (a.failed + b.failed) / (a.total + b.total) AS p, 1 / a.total + 1 / b.total AS weight
    FROM failure_by_processor AS a JOIN failure_by_processor AS b ON a.processor < b.processor
)
