SELECT * FROM cross_city_report
