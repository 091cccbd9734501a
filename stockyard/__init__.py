"""stockyard: Spark jobs that land stock-market provider data as bronze tables.

The jobs take the provider's raw landings (asset list, trade prints, daily-bar
response pages, company profiles and quarterly statement cells) and build the
priced universe, the daily price history of cheap stocks, a fundamentals
snapshot and wide quarterly statement tables.  Every step is a DataFrame
transformation, so Catalyst plans and Spark distributes the work.
"""

__version__ = "0.1.0"
