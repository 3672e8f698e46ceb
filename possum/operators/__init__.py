"""DataFrame-to-DataFrame operators: the reports and analyses themselves."""
