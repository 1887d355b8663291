"""Statistical models of prices, netbacks and arbs.

Fitting triggers Spark jobs; only coefficients and other fixed-size results are collected to the driver.
"""
