SELECT count(score) AS n, avg(score) AS mean, median(CAST(score AS DOUBLE)) AS median,
       var_pop(score) AS variance, stddev_pop(score) AS std_dev,
       quantile_cont(CAST(score AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(score AS DOUBLE), 0.75) AS q75,
       quantile_cont(CAST(score AS DOUBLE), 0.75) - quantile_cont(CAST(score AS DOUBLE), 0.25) AS iqr
FROM assessment_scores
