WITH scores AS (
    SELECT partner_id AS lifnr, arg_min_null(s.esg_ranking_score, place) AS esg_score,
        try_strptime(s.load_date::VARCHAR, '%Y%m%d')::DATE AS valid_from
    FROM (SELECT partner_id, unnest(esg_scores) AS s,
        generate_subscripts(esg_scores, 1) AS place FROM business_partners)
    WHERE valid_from IS NOT NULL
    GROUP BY lifnr, valid_from
)
SELECT *, coalesce(lead(valid_from) OVER (PARTITION BY lifnr ORDER BY valid_from) - 1, DATE '2025-07-01') AS valid_to
FROM scores
QUALIFY valid_from <= valid_to
