"""Warehouse jobs: cleansing (``silver``), star schema (``gold``), reports
(``reports``), data-quality checks (``quality``), reconciliations
(``reconcile``), audited loads (``loads``) and incremental deliveries
(``deliveries``)."""
