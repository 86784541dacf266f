-- Each request once, with NaN and infinities as null.
SELECT DISTINCT
    request_id,
    batch_id,
    source,
    requested_at,
    CASE WHEN isfinite(age) THEN age END AS age,
    CASE WHEN isfinite(trestbps) THEN trestbps END AS trestbps,
    CASE WHEN isfinite(chol) THEN chol END AS chol,
    CASE WHEN isfinite(thalach) THEN thalach END AS thalach,
    CASE WHEN isfinite(oldpeak) THEN oldpeak END AS oldpeak,
    CASE WHEN isfinite(sex) THEN sex END AS sex,
    CASE WHEN isfinite(cp) THEN cp END AS cp,
    CASE WHEN isfinite(fbs) THEN fbs END AS fbs,
    CASE WHEN isfinite(restecg) THEN restecg END AS restecg,
    CASE WHEN isfinite(exang) THEN exang END AS exang
FROM requests
