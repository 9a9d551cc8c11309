-- Positive rate of the decline label and the majority-class accuracy.
WITH s AS (SELECT count(*) AS n, coalesce(avg(is_declining_label::DOUBLE), 0::DOUBLE) AS p FROM prepared)
SELECT n::BIGINT AS rows, p AS positive_rate, greatest(p, 1::DOUBLE - p) AS majority_accuracy FROM s
