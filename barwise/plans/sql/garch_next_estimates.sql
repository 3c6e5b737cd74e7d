SELECT CAST(date_index + INTERVAL 1 DAY AS DATE) AS date_index
     , lead(estimate_mu) OVER (ORDER BY date_index) AS predicted_estimate_mu
     , lead(estimate_ar1) OVER (ORDER BY date_index) AS predicted_estimate_ar1
     , lead(estimate_ma1) OVER (ORDER BY date_index) AS predicted_estimate_ma1
     , lead(estimate_omega) OVER (ORDER BY date_index) AS predicted_estimate_omega
     , lead(estimate_alpha1) OVER (ORDER BY date_index) AS predicted_estimate_alpha1
     , lead(estimate_beta1) OVER (ORDER BY date_index) AS predicted_estimate_beta1
     , lead(estimate_gamma1) OVER (ORDER BY date_index) AS predicted_estimate_gamma1
     , lead(estimate_skew) OVER (ORDER BY date_index) AS predicted_estimate_skew
     , lead(estimate_shape) OVER (ORDER BY date_index) AS predicted_estimate_shape
     , se_mu
     , se_ar1
     , se_ma1
     , se_omega
     , se_alpha1
     , se_beta1
     , se_gamma1
     , se_skew
     , se_shape
     , t_mu
     , t_ar1
     , t_ma1
     , t_omega
     , t_alpha1
     , t_beta1
     , t_gamma1
     , t_skew
     , t_shape
     , pvalue_mu
     , pvalue_ar1
     , pvalue_ma1
     , pvalue_omega
     , pvalue_alpha1
     , pvalue_beta1
     , pvalue_gamma1
     , pvalue_skew
     , pvalue_shape
FROM garch_fits
