"""Jobs that populate, prioritize and monitor the label queue and write its verdicts back."""
