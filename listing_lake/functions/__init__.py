"""Column -> Column rules: JSON typing, repairs, text keys and calendar keys."""
