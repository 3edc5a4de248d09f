"""Jobs that chain operators, write their outputs and can be rerun after an interruption."""
