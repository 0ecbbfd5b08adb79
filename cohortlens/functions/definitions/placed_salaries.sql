(SELECT *, salary_package_lpa AS salary FROM students WHERE placement_status = 1 AND isfinite(salary_package_lpa))
