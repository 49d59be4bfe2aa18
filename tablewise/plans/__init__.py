"""The jobs: each takes the session and a folder and returns a DataFrame.

``mortality`` and ``mortality_models`` cover the statistics table, ``feed`` the
mortality topic, ``movies`` and ``vehicles`` the listings and the fuel ratings;
``models`` holds the line and clustering jobs they share, ``settings`` the filter
values and model parameters, and ``fits`` the fitted models kept for a session.
"""
