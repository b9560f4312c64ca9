"""Jobs that bind the operators to the raw tables of one input root."""
