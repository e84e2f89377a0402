"""DataFrame -> DataFrame operators of the price pipeline. They accept batch or
streaming DataFrames unless their docstring says otherwise."""
