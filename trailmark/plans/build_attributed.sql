SELECT * FROM attributed
