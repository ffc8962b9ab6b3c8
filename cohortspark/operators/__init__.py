"""DataFrame-to-DataFrame operators for cohort analytics."""
