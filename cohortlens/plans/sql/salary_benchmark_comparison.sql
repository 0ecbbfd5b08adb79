WITH placed AS $placed_salaries
SELECT
    request_id,
    unnest(['Predicted Salary', 'Placed Students Mean Salary', 'Placed Students Median Salary']) AS category,
    unnest([salary_lpa, (SELECT avg(salary) FROM placed), (SELECT median(salary) FROM placed)]) AS salary_lpa
FROM $scored_requests
WHERE prediction_task = 'Regression' AND EXISTS (FROM placed)
