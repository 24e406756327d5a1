SELECT insight FROM cross_city_report
