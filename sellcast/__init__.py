"""sellcast: sales-panel analytics and demand forecasting on Spark.

The library turns a monthly sell-in fact table (tonnes shipped per customer,
product and month) into product-month panels, exploratory reports (totals,
shares, Pareto tables, trends, seasonality, life cycles) and forecasts
(naive baselines, pooled lag regression, exponential smoothing, Theta,
ARIMA, boosted trees), with backtesting, ensembling and error metrics.

Subpackages:

* ``functions`` - column expressions (month arithmetic, clamps, labels, noise).
* ``sources``   - table loading, delimited text, sorted tables, forecast files,
  upserts into keyed tables.
* ``operators`` - DataFrame -> DataFrame building blocks (current sell-in,
  panels, rankings, features, naive forecasts, metrics, exploration).
* ``models``    - per-series and global forecasting models run as Spark jobs.
* ``plans``     - ready-made jobs of ``(spark, data_dir)`` that read the tables
  of a data folder and return a DataFrame.
* ``streaming`` - Structured Streaming jobs over the delivery feed.
"""

__version__ = "0.1.0"
