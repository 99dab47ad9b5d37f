SELECT accounts, gbp_stuck, shares[1] AS top1_pct, shares[2] AS top5_pct, shares[3] AS top20_pct
FROM (
    SELECT *, [
        (sign(pence) * sign(whole) * ((2000 * abs(pence) + abs(whole)) // nullif(2 * abs(whole), 0)) * 0.1)
            ::DECIMAL(20, 1)
        FOR pence IN held
    ] AS shares
    FROM (
        SELECT count(*) AS accounts, sum(gbp_stuck) AS gbp_stuck, (100 * sum(gbp_stuck))::HUGEINT AS whole,
               [100 * sum(gbp_stuck) FILTER (chase_order <= 1), 100 * sum(gbp_stuck) FILTER (chase_order <= 5),
                100 * sum(gbp_stuck) FILTER (chase_order <= 20)]::HUGEINT[] AS held
        FROM chase_worklist
    )
)
