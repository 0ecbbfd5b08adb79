CASE
    WHEN NOT EXISTS $placed_salaries THEN 'N/A'
    WHEN salary_lpa < (SELECT quantile_cont(salary, 0.25) FROM $placed_salaries) THEN 'Below Typical Placed Range'
    WHEN salary_lpa > (SELECT quantile_cont(salary, 0.75) FROM $placed_salaries) THEN 'Above Typical Placed Range'
    ELSE 'Within Typical Placed Range'
END
