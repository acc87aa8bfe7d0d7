"""ML jobs on the processed layer. Feature engineering, training and scoring all run on Spark."""
