"""lottoflow: lottery sales and player analytics on Spark DataFrames.

Four workloads share one set of operators:

* sales forecasting and backtesting over every city and game series at once
  (``operators.sales``, ``operators.timeseries``, ``plans.forecast_jobs``);
* problem-play risk: rule labels, a random-forest classifier, heavy-play
  streaks and province reports (``operators.risk``, ``plans.risk_jobs``);
* customer personas: encoding, scaling, k-means, PCA and readable segment
  profiles (``operators.personas``, ``plans.persona_jobs``);
* fraud classifiers compared on a cleaned, one-hot encoded table
  (``operators.fraud``, ``plans.fraud_jobs``).

Every operator takes and returns DataFrames; I/O stays in ``sources`` and
the whole jobs in ``plans``. Streaming variants live in ``streaming``.
"""

__version__ = "0.1.0"
