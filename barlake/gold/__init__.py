"""The eleven gold-layer analytics views.

Each function takes valid `bars`, one row per ticker and date, and returns a DataFrame. Functions that take
`companies` drop tickers with no matching company. `statements` defines the same views in SQL for the catalog.
"""
