"""shelfcast: retail demand forecasting and material planning on Spark DataFrames.

Two batch jobs and the operators they are built from:

* the sales forecast (``shelfcast.plans.forecast``): per-series regression for frequent
  sellers, a recent-sales baseline for the rest, rendered into a report table;
* the material requirements run (``shelfcast.plans.materials``): a multi-level
  bill-of-materials explosion into leaf material quantities per product.
"""

__version__ = "0.1.0"
