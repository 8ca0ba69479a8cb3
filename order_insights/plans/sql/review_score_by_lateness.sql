WITH last_reviews AS (
    SELECT order_id, review_score AS score,
           CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS answered
    FROM raw_reviews
    WHERE review_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY answered DESC NULLS LAST, row_no DESC) = 1
)
SELECT situacao, coalesce(score, 0) AS review_score, count(*) AS pedidos,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY situacao) AS percentual
FROM {{order_lateness_labels}} LEFT JOIN last_reviews USING (order_id)
GROUP BY situacao, review_score
