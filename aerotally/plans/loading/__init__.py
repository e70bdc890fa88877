"""Jobs that create a store and load raw lines into it."""
