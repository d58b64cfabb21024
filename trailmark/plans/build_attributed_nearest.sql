SELECT * FROM attributed_nearest
