WITH p AS (
    SELECT CAST("left" AS DOUBLE) AS y,
           CASE WHEN last_performance_rating IN ('PIP', 'C') THEN 1.0 ELSE 0.0 END AS p
    FROM wide
),
c AS (
    SELECT k, count(*) FILTER (WHERE y = k AND p = k) AS tp, count(*) FILTER (WHERE y = k) AS sup,
           count(*) FILTER (WHERE p = k) AS pred
    FROM p, (SELECT unnest([0.0, 1.0]) AS k) GROUP BY k
),
m AS (
    SELECT k, sup,
           CASE WHEN pred > 0 THEN tp / pred ELSE 0 END AS prec,
           CASE WHEN sup > 0 THEN tp / sup ELSE 0 END AS rec
    FROM c
),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE y = p) AS correct FROM p)
SELECT t.correct / t.total AS accuracy, 1 - t.correct / t.total AS error,
       sum(m.sup / t.total * m.prec) AS weighted_precision,
       sum(m.sup / t.total * m.rec) AS weighted_recall,
       sum(m.sup / t.total * CASE WHEN m.prec + m.rec > 0 THEN 2 * m.prec * m.rec / (m.prec + m.rec) ELSE 0 END) AS weighted_f1
FROM m, t GROUP BY t.total, t.correct
