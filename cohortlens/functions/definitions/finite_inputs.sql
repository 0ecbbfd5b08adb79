if(isfinite(ssc_percentage), ssc_percentage, NULL) AS ssc_percentage,
if(isfinite(hsc_percentage), hsc_percentage, NULL) AS hsc_percentage,
if(isfinite(degree_percentage), degree_percentage, NULL) AS degree_percentage,
if(isfinite(cgpa), cgpa, NULL) AS cgpa,
if(isfinite(entrance_exam_score), entrance_exam_score, NULL) AS entrance_exam_score,
if(isfinite(technical_skill_score), technical_skill_score, NULL) AS technical_skill_score,
if(isfinite(soft_skill_score), soft_skill_score, NULL) AS soft_skill_score,
if(isfinite(attendance_percentage), attendance_percentage, NULL) AS attendance_percentage
