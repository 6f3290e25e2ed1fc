"""Machine learning on the tracker's data, using DataFrames for features and Spark MLlib to train without sampling."""
