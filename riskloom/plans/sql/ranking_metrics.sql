-- uses: scored_gold_rows
WITH cards AS (
    SELECT risk, label = 1 AS fraud FROM scored_gold_rows WHERE is_card
), curve AS (
    SELECT cut, avg((risk >= cut)::INT) FILTER (fraud) AS recall,
           avg((risk >= cut)::INT) FILTER (NOT fraud) AS fallout,
           avg(fraud::INT) FILTER (risk >= cut) AS purity
    FROM (SELECT DISTINCT risk AS cut FROM cards), cards
    GROUP BY cut
), strips AS (
    SELECT (recall - lag(recall, 1, 0) OVER w) * (purity + lag(purity, 1, purity) OVER w) / 2 AS pr,
           (fallout - lag(fallout, 1, 0) OVER w) * (recall + lag(recall, 1, 0) OVER w) / 2 AS roc
    FROM curve
    WHERE recall IS NOT NULL AND fallout IS NOT NULL
    WINDOW w AS (ORDER BY cut DESC)
)
SELECT count(*) AS row_count, count(*) FILTER (fraud) AS fraud_count,
       (SELECT sum(pr) FROM strips) AS pr_auc, (SELECT sum(roc) FROM strips) AS roc_auc
FROM cards
