CASE WHEN salary_lpa < 5 THEN 'Low' WHEN salary_lpa < 9 THEN 'Medium' WHEN salary_lpa >= 9 THEN 'High' END
