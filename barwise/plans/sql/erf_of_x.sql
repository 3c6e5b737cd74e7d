-- erf(x) for a column x: 2/sqrt(pi) exp(-x^2) sum_n x (2x^2)^n / (2n+1)!!, +-1 beyond |x| = 6.
CASE WHEN x IS NULL THEN NULL WHEN x = 0 THEN 0.0 WHEN abs(x) > 6 THEN sign(x) * 1.0
     ELSE sign(x) * least(1.0, 2.0 / sqrt(pi()) * exp(-x * x) * abs(x)
          * list_sum([exp(n * ln(2 * x * x) - (lgamma(2 * n + 2) - n * ln(2) - lgamma(n + 1))) FOR n IN range(0, 161)]))
END
